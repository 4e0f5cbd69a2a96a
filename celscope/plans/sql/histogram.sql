SELECT * EXCLUDE series FROM selected_histograms WHERE series = 'total_watch_time_hours'
