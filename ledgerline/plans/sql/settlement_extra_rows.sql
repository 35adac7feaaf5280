-- Target settlements with no source settlement.
SELECT t.* FROM tgt_settlements t
WHERE NOT EXISTS (SELECT 1 FROM src_settlements s WHERE s.settlement_id = t.settlement_id)
