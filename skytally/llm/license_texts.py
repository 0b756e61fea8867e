"""Templates for common licence notices, paired with their SPDX identifiers.

Double braces mark required phrases that distinguish a licence from similar ones.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the {{Apache License, Version 2.0}} (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
"""
_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU
General Public License}} as published by the Free Software Foundation, either {{version %d}} of the
License, or (at your option) any later version.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

NOTICES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the {{Apache}} License, Version {{2.0}}."),
    ("Apache-2.0", _APACHE_HEADER),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT),
    *(
        (f"CC-{code}-4.0", "Licensed under {{CC %s 4.0}}." % code)
        for code in _CREATIVE_COMMONS
    ),
    *(
        (f"CC-{code}-4.0", "Creative Commons {{%s 4.0}} International License" % terms)
        for code, terms in _CREATIVE_COMMONS.items()
    ),
    ("CC0-1.0", "{{CC0}} 1.0 Universal Public Domain Dedication"),
    (
        "GPL-2.0-only",
        "Licensed under the {{GNU General Public License}}, version {{2}}.",
    ),
    ("GPL-2.0-or-later", _GPL_HEADER % 2),
    (
        "GPL-3.0-only",
        "Licensed under the {{GNU General Public License}}, version {{3}}.",
    ),
    ("GPL-3.0-or-later", _GPL_HEADER % 3),
    ("ISC", _ISC_GRANT),
    ("LicenseRef-All-Rights-Reserved", "{{All rights reserved}}."),
    ("MIT", "Released under the {{MIT License}}."),
    ("MIT", _MIT_GRANT),
    ("MPL-2.0", _MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
