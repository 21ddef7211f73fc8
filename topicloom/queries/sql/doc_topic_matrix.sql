-- uses: article_texts as texts, current_model as models, heat_map_sample
SELECT article_id, label,
    round(mixture[1], 2) AS t0, round(mixture[2], 2) AS t1, round(mixture[3], 2) AS t2,
    round(mixture[4], 2) AS t3, round(mixture[5], 2) AS t4, round(mixture[6], 2) AS t5,
    round(mixture[7], 2) AS t6, round(mixture[8], 2) AS t7, round(mixture[9], 2) AS t8,
    round(mixture[10], 2) AS t9, round(mixture[11], 2) AS t10, round(mixture[12], 2) AS t11,
    round(mixture[13], 2) AS t12, round(mixture[14], 2) AS t13, round(mixture[15], 2) AS t14,
    round(mixture[16], 2) AS t15, round(mixture[17], 2) AS t16, round(mixture[18], 2) AS t17,
    round(mixture[19], 2) AS t18, round(mixture[20], 2) AS t19
FROM heat_map_sample
