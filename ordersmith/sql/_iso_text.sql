lpad(CAST(year(order_date) AS VARCHAR), 4, '0') || '-' || lpad(CAST(month(order_date) AS VARCHAR), 2, '0')
    || '-' || lpad(CAST(day(order_date) AS VARCHAR), 2, '0')
