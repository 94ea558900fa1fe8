WITH steps AS (
    SELECT msg_partition, msg_offset,
        msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
            AS missing,
        count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS key_messages
    FROM topic_messages
)
SELECT msg_partition, count(*) AS messages,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (missing > 0) AS gaps,
    coalesce(sum(missing), 0)::BIGINT AS lost_offsets,
    coalesce(max(missing), 0) AS largest_gap,
    max(key_messages) AS top_key_messages
FROM steps
GROUP BY msg_partition
