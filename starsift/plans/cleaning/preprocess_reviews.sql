WITH {{cleaning raw_reviews}}
SELECT {{processed_columns}} FROM cleaned
