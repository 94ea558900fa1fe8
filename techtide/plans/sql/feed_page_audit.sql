WITH ${page_audit}
SELECT * FROM page_audit
