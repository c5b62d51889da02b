SELECT unnest([<<'{name}'>>]) AS field_name
