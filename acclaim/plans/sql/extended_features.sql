-- uses: numeric_features, product_documents
SELECT numeric_features.*, joined_reviews, joined_summaries FROM numeric_features JOIN product_documents USING (asin)
