-- Each routed billing envelope delivery with its path, object id and sandbox flag.
SELECT id AS envelope_id, received_at AS delivered_at,
       CASE WHEN type IN ('invoice.paid', 'invoice.payment_succeeded') THEN 'invoice'
            WHEN type = 'charge.succeeded' THEN 'charge'
            ELSE 'refund' END AS route,
       data.object.id AS object_id,
       coalesce(livemode = false, false) AS is_sandbox
FROM billing_events
WHERE type IN ('invoice.paid', 'invoice.payment_succeeded', 'charge.succeeded', 'charge.refunded')
