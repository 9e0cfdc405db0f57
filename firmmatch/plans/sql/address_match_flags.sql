-- uses: graded
SELECT response_id, candidate_no, postCodeMatch, addressMatchStrong, addressMatchLoose FROM graded
