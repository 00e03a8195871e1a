-- Reporting category of every product from its department and main group.
SELECT p.sku,
       CASE WHEN d.code = '100' THEN 'GIDA'
            WHEN d.code = '200' AND p.main_group = '200.30' THEN 'MANAV'
            WHEN d.code = '200' THEN 'TAZE GIDA'
            WHEN d.code = '300' THEN 'GIDA DIŞI'
            WHEN d.code = '400' THEN 'NON FOOD'
            ELSE 'DİĞER REYONLAR' END AS category
FROM products p LEFT JOIN (SELECT DISTINCT code FROM departments) d ON d.code = p.department
