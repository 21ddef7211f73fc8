SELECT DISTINCT word FROM stop_words WHERE lang IN ('id', 'en') AND word <> ''
