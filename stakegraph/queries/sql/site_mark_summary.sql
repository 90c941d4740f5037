SELECT site, mark, count(*) AS companies FROM site_marks GROUP BY site, mark
