-- Each delivered post with its deals, campaign and flavours.
SELECT DISTINCT dm.media_id, dm.platform, dm.lwt_id, d.parent_job_id AS campaign_id, cf.flavour_id
FROM deal_media dm
LEFT JOIN deals d ON d.id = dm.lwt_id
LEFT JOIN (SELECT DISTINCT campaign_id, flavour_id FROM campaign_flavours) cf
  ON cf.campaign_id = d.parent_job_id
