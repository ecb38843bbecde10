SELECT * FROM {{load_postings}}
