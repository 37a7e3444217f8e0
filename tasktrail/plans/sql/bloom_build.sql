SELECT word, (CASE WHEN b >= 9223372036854775808 THEN b::HUGEINT - 18446744073709551616 ELSE b::HUGEINT END)::BIGINT AS bits
FROM (SELECT pos // 64 AS word, bit_or((1::UBIGINT) << (pos % 64)::UBIGINT) AS b FROM ({{bloom_positions}}) GROUP BY 1)
