SELECT review_id,
       strftime(date_submitted, '%H:%M - %-d ')
           || ['januari', 'februari', 'mars', 'april', 'maj', 'juni', 'juli', 'augusti',
               'september', 'oktober', 'november', 'december'][month(date_submitted)]
           || strftime(date_submitted, ' %Y') AS label
FROM {{review_rows}}
