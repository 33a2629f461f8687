SELECT * FROM {{book}}
