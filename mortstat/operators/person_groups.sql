-- Connected components of certificates linked by person id or by name and birth date.
WITH RECURSIVE @linked_groups
SELECT cert_id, group_id, group_size FROM person_group
