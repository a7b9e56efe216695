SELECT isbn, round(weight)::HUGEINT || 'g' AS label FROM {{book_rows}}
