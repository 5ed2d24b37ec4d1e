SELECT * EXCLUDE (other_action) FROM named_actions
