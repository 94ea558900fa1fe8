WITH contents AS (
    SELECT regexp_replace(content, '^\x{FEFF}', '') AS content FROM replay_files
),
elements AS (
    SELECT unnest(${json_array(content)}) AS event FROM contents
),
replayed AS (
    SELECT ${event_fields(event)} FROM elements
),
${mentions_of(replayed)}
${select_windows}
