WITH {{responses}},
{{typed_details}}
FROM typed_details
