-- uses: article_texts as texts, cleaned_texts
SELECT article_id, cleaned FROM cleaned_texts
