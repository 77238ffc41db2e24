FROM {{opened_positions}} WHERE exit_index IS NOT NULL
