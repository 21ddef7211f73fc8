-- uses: article_texts as texts, stop_word_hits
SELECT word, n_removed, n_articles FROM stop_word_hits
