-- The stream must arrive at the same rows as the query over the stored table.
{{trailing_week_totals}}
