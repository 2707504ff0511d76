FROM {{similar_edges}} WHERE src < dst
