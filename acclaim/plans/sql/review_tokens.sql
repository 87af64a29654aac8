-- uses: text_tokens
SELECT review_id, tokens, len(tokens)::INTEGER AS token_count FROM text_tokens WHERE text = 'review'
