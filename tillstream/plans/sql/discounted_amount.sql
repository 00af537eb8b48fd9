SELECT "partition", "offset", d.discount, amount, printf('%.2f', amount * (1 - d.discount))::DOUBLE AS amount_after_discount
FROM looked_up, (VALUES (0.1::DOUBLE), (0.2::DOUBLE)) AS d(discount)
