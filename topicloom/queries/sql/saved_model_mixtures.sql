-- uses: article_texts as texts, current_model as models, topic_shares
SELECT article_id, topic_id, p AS probability FROM topic_shares
