SELECT page_id, html AS text FROM pages
