-- Source settlements that never reached the target.
SELECT s.* FROM src_settlements s
WHERE NOT EXISTS (SELECT 1 FROM tgt_settlements t WHERE t.settlement_id = s.settlement_id)
