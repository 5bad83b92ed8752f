SELECT * FROM ${rule_results} WHERE starts_with(rule_name, 'AE')
