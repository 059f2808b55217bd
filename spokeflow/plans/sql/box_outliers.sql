-- uses: hour_member_fences
SELECT ride_id, start_row, end_row, hour, member_type, duration, label,
       if(label < fence_low, 'low', 'high') AS side,
       if(label < fence_low, fence_low, fence_high) AS fence
FROM hour_member_fences
WHERE label NOT BETWEEN fence_low AND fence_high
