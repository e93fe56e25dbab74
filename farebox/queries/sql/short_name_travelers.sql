SELECT lastname, firstname FROM travelers WHERE length(lastname) <= 4 ORDER BY 1, 2
