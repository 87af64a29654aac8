SELECT asin, awesomeness AS label, ('0x' || left(md5('1:' || asin), 8))::BIGINT AS draw,
       if(draw / 4294967296 < 0.3, 'holdout', 'fit') AS subset
FROM products SEMI JOIN reviews USING (split, asin)
WHERE split = 'train' AND awesomeness IN (0, 1)
