WITH ${stored_mentions},
${scores}
SELECT * FROM scores
