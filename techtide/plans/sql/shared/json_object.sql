-- A text that is a JSON object as JSON, or null.
CASE WHEN json_type(TRY_CAST($1 AS JSON)) = 'OBJECT' THEN TRY_CAST($1 AS JSON) END
