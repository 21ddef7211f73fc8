-- uses: tokenized
SELECT * EXCLUDE (text) FROM tokenized WHERE length_ok AND len(tokens) >= 15
