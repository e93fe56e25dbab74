SELECT row_number() OVER (
           ORDER BY lastname COLLATE fr, encode(lastname), firstname COLLATE fr, encode(firstname), id
       ) AS place,
       lastname, firstname, id AS traveler_id
FROM travelers
