WITH {{cleaning raw_reviews}}, {{length_charts}}
SELECT * FROM curves
