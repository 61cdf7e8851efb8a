-- Every payment once.
SELECT DISTINCT act_id, contact_id, act_date, amount,
       translate(act_type_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS act_type_id, campaign_id
FROM acts
