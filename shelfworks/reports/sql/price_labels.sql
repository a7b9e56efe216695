SELECT isbn,
       regexp_replace(
           reverse(regexp_replace(reverse(rounded_price::DECIMAL(26, 2)::VARCHAR), '(\d{3})\B', '\1,', 'g')),
           '^(-?)(\d\.)', '\10\2') || ':-' AS label
FROM {{book_rows}}
