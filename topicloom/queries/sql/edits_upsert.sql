-- uses: merged_pages
SELECT article_id, edit_id, text FROM merged_pages
