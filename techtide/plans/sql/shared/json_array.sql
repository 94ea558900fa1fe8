-- The elements of a text that is a JSON array, or null.
CASE WHEN json_type(TRY_CAST($1 AS JSON)) = 'ARRAY' THEN TRY_CAST($1 AS JSON) -> '$[*]' END
