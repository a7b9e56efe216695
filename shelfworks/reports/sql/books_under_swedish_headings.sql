SELECT isbn AS "ISBN", title AS "Titel", format AS "Format", dimensions AS "Dimensioner",
       weight AS "Vikt", price AS "Pris (SEK)", release_date AS "Utgivningsdatum"
FROM {{book_rows}}
