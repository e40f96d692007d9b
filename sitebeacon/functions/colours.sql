SELECT * FROM (VALUES ('GREEN', 1), ('AMBER', 2), ('RED', 3)) ranked(colour, severity)
