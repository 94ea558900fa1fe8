WITH ${changelog}
SELECT * FROM changelog
