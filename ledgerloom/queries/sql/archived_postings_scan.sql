SELECT * EXCLUDE origin FROM {{good_postings}} WHERE origin = 'archive'
