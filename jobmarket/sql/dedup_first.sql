SELECT run_id, job_id, term_rank, page_offset, pos, search_term FROM firsts
