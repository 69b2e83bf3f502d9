SELECT * FROM {{nulled raw_reviews}}
