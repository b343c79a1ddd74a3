-- The bank's lines against the books for September 2025.
-- uses: bank_lines
SELECT id,
       CASE WHEN book.id IS NULL THEN 'BANK_ONLY'
            WHEN bank.id IS NULL THEN 'BOOK_ONLY'
            WHEN bank.importe IS DISTINCT FROM book.importe THEN 'AMOUNT_DIFFERS'
            WHEN bank.fecha IS DISTINCT FROM book.fecha THEN 'DATE_DIFFERS'
            ELSE 'MATCHED' END AS status,
       bank.fecha AS bank_date, bank.importe AS bank_amount,
       book.fecha AS book_date, book.importe AS book_amount,
       (coalesce(bank.importe, 0)::DECIMAL(28, 2) - coalesce(book.importe, 0))::DECIMAL(28, 2)
           AS difference
FROM (FROM bank_lines WHERE wins) bank FULL JOIN pago book USING (id)
WHERE '2025-09' IN (strftime(bank.fecha, '%Y-%m'), strftime(book.fecha, '%Y-%m'))
