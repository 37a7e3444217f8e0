SELECT request_id, rank::INTEGER AS rank, id, score FROM ({{scored_hits}})
