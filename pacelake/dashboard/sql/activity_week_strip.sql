-- uses: activity_heatmap
SELECT *, strftime(date_day, '%a, %b %d') AS day_label, strftime(date_day, '%A, %b %d %Y') AS date_text
FROM activity_heatmap
WHERE date_day >= DATE '2027-05-13'
