SELECT * FROM ${newest_staged_facts}
