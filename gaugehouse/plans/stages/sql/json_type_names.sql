-- The JSON type behind each of DuckDB's names.
SELECT MAP {'OBJECT': 'object', 'ARRAY': 'array', 'VARCHAR': 'string', 'BOOLEAN': 'boolean', 'NULL': 'null',
            'DOUBLE': 'number', 'BIGINT': 'number', 'UBIGINT': 'number'}
