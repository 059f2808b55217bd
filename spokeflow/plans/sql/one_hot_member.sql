-- uses: index_categories
SELECT ride_id, station_row, member_type, max(member_index) OVER () AS n_slots,
       nullif(member_index, max(member_index) OVER ()) AS slot
FROM index_categories
