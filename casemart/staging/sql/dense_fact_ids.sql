SELECT src_order, row_number() OVER (ORDER BY src_order) AS id_notificacao FROM notifications
