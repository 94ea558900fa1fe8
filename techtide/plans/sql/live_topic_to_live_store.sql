WITH ${topic_mentions},
${scores}
SELECT * FROM scores WHERE score > 0
