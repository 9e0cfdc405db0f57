-- The standard result columns for a table gradable, which the including statement provides.
WITH padded AS (
    SELECT *, rpad(coalesce(match_grade, ''), 11, 'F') AS g,
        rpad(coalesce(data_profile, ''), 28, 'F') AS p
    FROM gradable
), decoded AS (
    SELECT *,
        g[1] AS MG_Name, g[2] AS MG_StreetNumber, g[3] AS MG_StreetName, g[4] AS MG_City,
        g[5] AS MG_State, g[6] AS MG_PObox, g[7] AS MG_Phone, g[8] AS MG_PostCode,
        g[9] AS MG_Density, g[10] AS MG_Uniqueness, g[11] AS MG_SIC,
        p[1:2] AS MDP_Name, p[3:4] AS MDP_StreetNumber, p[5:6] AS MDP_StreetName,
        p[7:8] AS MDP_City, p[9:10] AS MDP_State, p[11:12] AS MDP_PObox, p[13:14] AS MDP_Phone,
        p[15:16] AS MDP_PostCode, p[17:18] AS MDP_DUNS, p[19:20] AS MDP_SIC,
        p[21:22] AS MDP_Density, p[23:24] AS MDP_Uniqueness, p[25:26] AS MDP_NationalID,
        p[27:28] AS MDP_URL,
        coalesce(name_score, 0) AS nameMatchScore,
        coalesce(component_count, 0) AS matchGradeComponentsCount,
        confidence_code AS confidenceCode,
        g[2] IN ('A', 'B') AS number_agrees, g[3] IN ('A', 'B') AS street_agrees,
        g[4] IN ('A', 'B') AS city_agrees, g[5] IN ('A', 'B') AS state_agrees,
        g[8] IN ('A', 'B') AS postcode_agrees
    FROM padded
), flagged AS (
    SELECT *,
        p[1:2] IN ('00', '01') AS isPrimary,
        g[7] = 'A' AS phoneMatch,
        p[1:2] = '03' AS isExec,
        p[27:28] = '00' AS urlMatch,
        coalesce(upper(replace(name, 'ß', 'ss'))
                 = upper(replace(coalesce(match_name, ''), 'ß', 'ss')), false) AS exactName,
        CASE WHEN matchGradeComponentsCount > 7 THEN nameMatchScore >= 60
             WHEN matchGradeComponentsCount = 7 THEN nameMatchScore >= 70
             ELSE false END AS strongName,
        g[1] IN ('A', 'B') AS closeName,
        p[1:2] = '20' OR (g[1] = 'Z' AND confidence_code = 10) AS regNoMatch,
        coalesce(registration_count > 0, false) AS isRegistered,
        postal_code IS NOT DISTINCT FROM match_postal_code AS postCodeMatch,
        CASE WHEN g[2:3] = 'AA' AND city_agrees THEN true
             WHEN match_country IN ('GB', 'NL') AND number_agrees
             THEN postCodeMatch OR state_agrees OR (postcode_agrees AND city_agrees)
                  OR (postcode_agrees AND street_agrees)
             ELSE false END AS addressMatchStrong,
        len(list_filter(
            [number_agrees, street_agrees, city_agrees, postcode_agrees OR postCodeMatch],
            lambda holds: holds)) >= 2 AS addressMatchLoose
    FROM decoded
), summarized AS (
    SELECT *, exactName OR strongName OR closeName AS named,
        addressMatchStrong OR addressMatchLoose AS located
    FROM flagged
)
SELECT DATE '2024-01-31' AS update_date, confidence_code >= 5 AS accepted, source_id AS input_id,
    name AS input_company_name, streetaddress AS input_streetaddress, city AS input_city,
    country AS input_country, duns AS match_duns, match_name, name_score AS match_nameMatchScore,
    match_status, match_streetaddress, match_city, match_country,
    confidence_code::BIGINT AS match_confidenceCode, COLUMNS('^(MG|MDP)_'),
    nameMatchScore, matchGradeComponentsCount, confidenceCode,
    isPrimary, phoneMatch, isExec, urlMatch, exactName, strongName, closeName, regNoMatch,
    isRegistered, postCodeMatch, addressMatchStrong, addressMatchLoose,
    CASE WHEN regNoMatch AND named AND located THEN 'SIT1'
         WHEN exactName AND located THEN 'SIT2'
         WHEN regNoMatch AND named THEN 'REG1'
         WHEN strongName AND located THEN 'SIT3'
         WHEN closeName AND addressMatchStrong THEN 'SIT4'
         WHEN phoneMatch AND (strongName OR exactName) THEN 'CMP1'
         WHEN phoneMatch AND closeName THEN 'CMP2'
         WHEN exactName THEN if(isRegistered, 'CMP3', 'CMP4')
         WHEN strongName AND (city_agrees OR postcode_agrees) THEN 'CMP5'
         WHEN regNoMatch THEN 'REG2'
         WHEN named THEN if(strongName, 'CMP7', 'CMP8')
         WHEN urlMatch THEN 'URL1'
         WHEN located THEN 'GEO1'
         ELSE 'UNC' END AS customMatchGrade,
    response_id, candidate_no
FROM summarized
