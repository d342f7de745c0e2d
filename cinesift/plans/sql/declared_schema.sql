-- Declared fields with resolved type names, default nullability and schema validity.
SELECT schema_name, position, field_name,
  CASE WHEN lower(type_name) IN ('string', 'integer', 'long', 'float', 'double', 'boolean', 'date', 'timestamp')
       THEN lower(type_name) END AS data_type,
  coalesce(nullable, true) AS nullable,
  bool_and(lower(type_name) IN ('string', 'integer', 'long', 'float', 'double', 'boolean', 'date', 'timestamp'))
    OVER (PARTITION BY schema_name) AS valid
FROM schema_fields
