-- The names of the KPIs in each group.
SELECT kpi_group, unnest(names) AS event_type FROM (VALUES
    ('SCHEDULE', ['Country Regulatory Submission', 'Subject Enrollment Tracking', 'Site Activation Tracking',
                  'Internal Resource Impact']),
    ('OVERALL', ['Calculated Overall RAG Assessment', 'PL Overall RAG Assessment']),
    ('QUALITY', ['Monitoring Visit Reports Aging', 'Query Aging', 'Site Data Entry', 'Service Delivery Risk',
                 'Trial Master File (TMF) Completeness', 'Quality Issue', 'Vendor',
                 'Source Data Verification & Monitoring']),
    ('BUDGET', ['Initial Agreement Status', 'Change Order Status', 'Gross Profit Percentage To Date',
                'Investigator Payments']),
    ('RESOURCE', ['Internal Resource Impact'])
) members(kpi_group, names)
