SELECT h.order_id, h.truck_id, h.order_ts, line.order_detail_id, line.line_number,
       menu.truck_brand_name, menu.menu_type, truck.primary_city, truck.region, truck.country,
       truck.franchise_flag, truck.franchise_id, owner.first_name AS franchisee_first_name,
       owner.last_name AS franchisee_last_name, place.location_id, member.customer_id,
       member.first_name, member.last_name, member.e_mail, member.phone_number,
       member.children_count, member.gender, member.marital_status, line.menu_item_id,
       menu.menu_item_name, line.quantity, line.unit_price, line.price, h.order_amount,
       h.order_tax_amount, h.order_discount_amount, h.order_total
FROM order_header AS h
JOIN pos_location AS place ON place.location_id = h.location_id
JOIN truck USING (truck_id)
JOIN franchise AS owner USING (franchise_id)
JOIN order_detail AS line USING (order_id)
JOIN menu USING (menu_item_id)
LEFT JOIN customer_loyalty AS member ON member.customer_id = h.customer_id
