-- uses: article_texts as texts, term_totals
SELECT term, tf, df FROM term_totals
