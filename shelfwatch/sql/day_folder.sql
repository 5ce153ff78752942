('year=' || run_id[1:4] || '/month=' || run_id[5:6] || '/day=' || run_id[7:8])
