WITH rules(role_types, grant_scope, privileges) AS (
    VALUES ('readonly app', 'database', 'CONNECT'),
           ('readonly app', 'tables', 'SELECT INSERT UPDATE DELETE'),
           ('readonly app', 'default_tables', 'CREATE DROP SELECT INSERT UPDATE DELETE'),
           ('readonly app', 'default_sequences', 'CREATE DROP SELECT INSERT UPDATE DELETE'),
           ('readonly app', 'default_types', 'USAGE'),
           ('readonly app dba', 'default_functions', 'EXECUTE'),
           ('app', 'default_schemas', 'CREATE USAGE'),
           ('app', 'default_sequences', 'USAGE'),
           ('dba', 'database', 'CREATE DROP CONNECT ZONECONFIG'),
           ('dba', 'tables', 'CREATE DROP SELECT INSERT UPDATE DELETE'),
           ('dba', 'default_tables', 'ALL'),
           ('dba', 'default_sequences', 'ALL'),
           ('dba', 'default_schemas', 'ALL'),
           ('dba', 'default_types', 'ALL'),
           ('ui mode analytics_exporter', 'database', 'CONNECT ZONECONFIG'),
           ('ui mode analytics_exporter', 'tables', 'SELECT'),
           ('ui mode analytics_exporter', 'default_sequences', 'SELECT'),
           ('ui mode analytics_exporter', 'default_tables', 'SELECT ZONECONFIG'),
           ('ui mode analytics_exporter', 'default_schemas', 'USAGE'),
           ('ui mode analytics_exporter', 'default_types', 'USAGE'))
SELECT bucket_name, object_key, database_name, role_name, grant_scope,
       list_sort(list_distinct(flatten(list(string_split(privileges, ' '))))) AS privilege_list
FROM {{role_lines}} JOIN rules ON list_contains(string_split(role_types, ' '), role_type)
WHERE is_service
GROUP BY bucket_name, object_key, database_name, role_name, grant_scope
