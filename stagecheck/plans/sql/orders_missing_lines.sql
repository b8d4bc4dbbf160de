-- One verdict per order: FAIL when no line item carries its key.
SELECT o_orderkey AS record_id,
       CASE WHEN EXISTS (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey) THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN EXISTS (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey) THEN 'PASS'
            ELSE 'order has no line items' END AS message
FROM orders o
